"""CLI entry point. Run ``python -m signalmill`` or pass this file to spark-submit."""

from signalmill.cli import main

if __name__ == "__main__":
    main()
