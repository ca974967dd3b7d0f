"""Operations of a training-corpus pipeline over a table of documents."""
