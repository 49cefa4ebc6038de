"""Machine learning on graphs, using DataFrames for feature engineering and Spark ML for fitting."""
