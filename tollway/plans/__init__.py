"""Jobs over a folder of input tables: each takes a SparkSession and the folder and returns a DataFrame."""
