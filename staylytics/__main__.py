from staylytics.cli import main

raise SystemExit(main())
