"""Fitting, comparing and saving classifiers with Spark MLlib."""
