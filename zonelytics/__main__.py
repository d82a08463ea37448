from zonelytics.cli import main

raise SystemExit(main())
