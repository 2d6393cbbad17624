"""Run each refresh step in isolation to inspect the effect of a single rule on a whole table."""
