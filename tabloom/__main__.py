"""Entry point for ``python -m tabloom`` and application file for ``spark-submit``."""

from tabloom.cli import main

if __name__ == "__main__":
    main()
