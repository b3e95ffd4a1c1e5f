import sys

from mergewright.cli import main

sys.exit(main())
