"""DataFrame operators: cleaning rules, de-duplication, ids, splits, profiles, joins."""
