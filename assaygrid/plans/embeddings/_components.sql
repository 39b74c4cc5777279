embedding[1] AS e0, embedding[2] AS e1, embedding[3] AS e2, embedding[4] AS e3,
embedding[5] AS e4, embedding[6] AS e5, embedding[7] AS e6, embedding[8] AS e7
