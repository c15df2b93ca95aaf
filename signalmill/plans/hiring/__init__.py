"""Job market analytics: postings, companies, required skills and demand trends."""
