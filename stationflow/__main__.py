import sys

from stationflow.cli import main

sys.exit(main())
