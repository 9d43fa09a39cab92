"""Whole jobs over a folder of export tables, one function per report or search.

Each job takes a SparkSession and the folder holding the Parquet tables and
returns a DataFrame; nothing is collected to the driver.
"""
