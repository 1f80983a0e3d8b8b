"""Build one row of features per customer from facts and monthly history."""
