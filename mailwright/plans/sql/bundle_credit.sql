SELECT uid, periods, credit FROM ${mailable_credit} WHERE campaign = 'SummitJun25'
