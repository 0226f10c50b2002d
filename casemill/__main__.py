import sys

from casemill.cli import main

sys.exit(main())
