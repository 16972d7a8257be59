"""Jobs that build the state-by-election panel and model it."""
