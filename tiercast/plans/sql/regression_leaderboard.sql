SELECT *, (row_number() OVER (ORDER BY spearman DESC NULLS LAST, model))::INT AS place FROM scorecards
