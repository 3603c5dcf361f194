"""URL filtering with hierarchical host and path rules, using only built-in Spark functions."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    inline,
    left,
    length,
    lit,
    regexp_extract,
    reverse,
    right,
    split,
    struct,
    translate,
    when,
)

from starmart.llm.columns import sanitized_text
from starmart.llm.prefix_sweep import with_prefixes
from starmart.operators.joins import BulkLookup
from starmart.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def _lowercase_host(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _reverse_labels(host: Column) -> Column:
    return array_join(reverse(split(host, r"\.")), ".")


def _host_key(host: Column) -> Column:
    """Map ``example.com`` to ``com.example.``, a prefix matching only it and its subdomains."""
    return concat(_reverse_labels(host), lit("."))


def _path_key(host: Column, path: Column) -> Column:
    """Build the key for a host and path, two characters longer than their combined length."""
    return concat(_host_key(host), lit("/"), path)


def _match_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and ``verdict`` for each distinct matched ``host`` and ``path``.

    Rules nest by both host and path, so prefix matching takes two passes: the first finds each
    URL's enclosing domains that have rules, and the second the longest matching path under each.
    """
    host, path = col("host"), col("path")
    host_matches_df = with_prefixes(
        urls.select(_host_key(host).alias("key"), struct(host, path).alias("value")),
        rules.select(_host_key(host).alias("prefix"), lit("").alias("tag")),
    )
    domain = right(host, col("length") - 1).alias("domain")
    domains_df = materialize(
        host_matches_df.select("value.*", inline("stack")).select(host, path, domain)
    )

    path_matches_df = with_prefixes(
        domains_df.select(
            _path_key(col("domain"), path).alias("key"), struct("*").alias("value")
        ),
        rules.select(
            _path_key(host, path).alias("prefix"), col("verdict").alias("tag")
        ),
    )
    candidates_df = path_matches_df.select("value.*", inline("stack"))
    rule = left(concat("domain", path), col("length") - 2).alias("rule")
    priority = struct("length", length("domain"), col("tag").alias("verdict"), rule)
    best_rules_df = candidates_df.groupBy(host, path).agg(F.max(priority).alias("best"))
    return best_rules_df.select(host, path, "best.rule", "best.verdict")


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the best matching ``rule`` and its ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased,
    and the path continues to ``?`` or ``#``. ``rules`` is a DataFrame of any size with ``host``,
    ``path`` and ``verdict``. A rule matches URLs on its host or any subdomain whose path starts
    with the rule's path. The longest match (host plus path) takes precedence; ties go to the longer
    host, then to ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. In rules, a null host or path is
    treated as empty, and any verdict other than ``allow`` blocks. All rows are returned, including
    duplicates, but each distinct host and path is evaluated once. Columns that share a name with an
    output column are overwritten. Empty ``pages`` returns no rows, and empty ``rules`` assigns the
    default verdict to every row.
    """
    verdict = when(col("verdict") == ALLOW, ALLOW).otherwise(BLOCK)
    normalized_cols = {
        "host": _lowercase_host(sanitized_text("host")),
        "path": sanitized_text("path"),
        "verdict": verdict,
    }
    rules = rules.withColumns(normalized_cols).select(*normalized_cols)
    host, path = (
        regexp_extract(sanitized_text("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    parsed_df = pages.drop("rule", "verdict").withColumns(
        {"host": _lowercase_host(host), "path": path}
    )
    best_rules_df = _match_best_rules(
        parsed_df.select("host", "path").distinct(), rules
    )

    packed_df = parsed_df.select("host", "path", struct("*").alias("page"))
    joined_df = BulkLookup(best_rules_df, ["host", "path"]).attach(packed_df)
    return joined_df.select(
        "page.*", "rule", coalesce("verdict", lit(default)).alias("verdict")
    )
