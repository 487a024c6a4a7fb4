"""Customer models trained on the star schema with Spark MLlib."""
