import sys

from eventprep.cli import main

sys.exit(main())
