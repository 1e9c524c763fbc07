"""Training-data preparation: tokenized records, deduplication, language and quality scores,
vector search, packing, web archives and benchmark decontamination, each as Spark jobs."""
