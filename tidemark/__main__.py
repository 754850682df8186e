"""``python -m tidemark``: run one job; see :mod:`tidemark.cli`."""

from tidemark.cli import main

raise SystemExit(main())
