import sys

from starmart.cli import main

sys.exit(main())
