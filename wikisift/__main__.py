import sys

from wikisift.cli import main

sys.exit(main())
