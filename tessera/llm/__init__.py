"""Operations that turn a raw text corpus into training data: filtering, near-duplicate
joins, decontamination, mixing and tokenised output."""
