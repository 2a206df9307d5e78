"""Jobs built from the operators: loads, checks, merges and reports over the farm tables."""
