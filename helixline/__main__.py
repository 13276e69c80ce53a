import sys

from helixline.cli import main

sys.exit(main())
