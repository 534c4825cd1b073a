import sys

from reeltrail.cli import main

sys.exit(main())
