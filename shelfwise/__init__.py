"""Product suggestion analytics for a sales data mart, built on Spark DataFrames."""
