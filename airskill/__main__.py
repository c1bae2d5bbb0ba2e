import sys

from airskill.cli import main

sys.exit(main())
