"""``python -m changewatch.llm <job> --source <folder> --target <folder>`` writes a job's result as Parquet."""

from changewatch import cli
from changewatch.llm import jobs

if __name__ == "__main__":
    cli.main(jobs=cli.get_module_jobs(jobs))
