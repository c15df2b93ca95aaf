"""Knowledge base pipeline: document chunking, embedding, search and question answering."""
