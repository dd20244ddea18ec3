from stopclock.cli import main

raise SystemExit(main())
