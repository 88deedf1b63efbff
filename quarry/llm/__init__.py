"""Jobs that prepare text for language-model training: tokens, filters, duplicates, shards."""
