SELECT * FROM weekly_accuracy
