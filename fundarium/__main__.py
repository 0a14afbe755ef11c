from fundarium.cli import main

raise SystemExit(main())
