"""Preparation of training corpora: deduplication, quality filters, mixing, extraction,
archives, tokenisation and chat formatting, each as Spark jobs over whole tables."""
