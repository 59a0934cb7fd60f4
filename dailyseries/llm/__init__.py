"""Training-data operators on text corpora: quality, duplicates, language, toxicity, licences, mixing, sharding."""
