"""DataFrame -> DataFrame building blocks of the evaluation and its reports."""
