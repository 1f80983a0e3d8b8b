"""Identity resolution: match national IDs and insured persons to bank customers."""
