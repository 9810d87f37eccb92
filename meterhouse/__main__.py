import sys

from meterhouse.cli import main

sys.exit(main())
