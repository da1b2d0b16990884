"""Entry point for ``python -m tabloom.llm`` and ``spark-submit``."""

from tabloom.cli import main
from tabloom.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
