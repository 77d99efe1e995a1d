import sys

from tillrank.cli import main

sys.exit(main())
