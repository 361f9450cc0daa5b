"""Structure analysis, rule extraction and scoring for decision trees stored as node tables."""
