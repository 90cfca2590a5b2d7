"""Plans: compositions of functions and operators into the postings model and its reports."""
