"""Detect and redact personally identifiable information (PII).

Patterns match PII with a recognisable format. A skip-chain conditional random field adds
context-dependent PII: names and numbers that follow a cue, and their other mentions in the same
document.
"""
