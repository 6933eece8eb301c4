"""DataFrame transforms: message decoding, record parsing, validation, responses and marts."""
