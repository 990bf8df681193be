"""Training, tuning, evaluation and scoring of the speed classifier with Spark MLlib."""
