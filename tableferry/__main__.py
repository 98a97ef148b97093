import sys

from tableferry.cli import main

sys.exit(main())
