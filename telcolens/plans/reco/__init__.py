"""Plan recommenders: rule-plus-similarity for all members, and similar-member votes."""
