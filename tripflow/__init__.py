"""Apache Spark pipelines that turn raw taxi trip data into cleaned tables, reports and models."""
