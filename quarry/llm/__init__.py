"""Jobs that prepare text, vectors and conversations for training language
models.  Each module holds one operator and the job that applies it to a
folder of tables."""
