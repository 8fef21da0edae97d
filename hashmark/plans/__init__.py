"""Dataset and report definitions, each a function that transforms input tables into a DataFrame."""
