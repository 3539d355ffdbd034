"""Pluggable text models. Each model is a function that maps a text column to a result column."""
