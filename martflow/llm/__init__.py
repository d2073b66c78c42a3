"""Preparation of text corpora for language-model training: filtering, deduplication, scoring,
mixing and sharding, each as a Spark job over whole tables."""
