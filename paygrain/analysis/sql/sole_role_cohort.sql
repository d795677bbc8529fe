SELECT employee_id, gross_pay FROM released_people WHERE sole_teacher
