"""Text mining on lyrics: word associations, song and artist similarity, clustering and models."""
