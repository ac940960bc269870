from eventlens.cli import main

raise SystemExit(main())
