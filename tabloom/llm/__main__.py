"""Command-line entry point for the corpus reports: ``python -m tabloom.llm``."""

from tabloom.cli import main
from tabloom.llm.jobs import REPORTS

if __name__ == "__main__":
    main(jobs={report.__name__: report for report in REPORTS})
