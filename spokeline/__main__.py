import sys

from spokeline.cli import main

sys.exit(main())
