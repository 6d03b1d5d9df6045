"""SentencePiece encoding and decoding, with piece offsets into the original text."""
