"""Jobs that prepare text corpora for training language models: repeated passages,
near copies, secrets, personal data, quality, benchmark leaks and source mixing."""
