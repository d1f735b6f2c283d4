"""Entry point for ``python -m offspan``: run the streaming detector on two watched directories."""

import sys

from offspan.streaming.launch import main

if __name__ == "__main__":
    sys.exit(main())
