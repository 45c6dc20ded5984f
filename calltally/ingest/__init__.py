"""Validation and loading of CSV files from branch offices, whose column layouts vary from file to file."""
