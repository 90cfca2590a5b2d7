"""normspark: Spark DataFrame operators and jobs that turn raw job-posting rows into a clean
staging table, a third-normal-form model, a star schema and data-quality reports."""

__version__ = "0.1.0"
