"""Entry point for ``python -m funnelmill``."""

import sys

from funnelmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
