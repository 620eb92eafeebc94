"""Plans: the reports, checks and analyses, each a function of input DataFrames."""
