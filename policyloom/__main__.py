import sys

from policyloom.cli import main

sys.exit(main())
